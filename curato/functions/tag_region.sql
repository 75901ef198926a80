SELECT exhibition_id, CASE WHEN contains(address, '서울') OR contains(address, '종로') OR contains(address, '중구') OR contains(address, '용산') OR contains(address, '강남') OR contains(address, '서초') OR contains(address, '송파') OR contains(address, '마포') OR contains(address, '영등포') OR contains(address, '이태원') THEN '서울' WHEN contains(address, '경기') OR contains(address, '수원') OR contains(address, '성남') OR contains(address, '용인') OR contains(address, '고양') OR contains(address, '부천') OR contains(address, '안양') OR contains(address, '화성') OR contains(address, '일산') THEN '경기' WHEN contains(address, '인천') THEN '인천' WHEN contains(address, '부산') THEN '부산' WHEN contains(address, '대구') THEN '대구' WHEN contains(address, '대전') THEN '대전' WHEN contains(address, '광주') THEN '광주' WHEN contains(address, '울산') THEN '울산' WHEN contains(address, '세종') THEN '세종' WHEN contains(address, '강원') OR contains(address, '춘천') OR contains(address, '강릉') THEN '강원' WHEN contains(address, '충북') OR contains(address, '청주') THEN '충북' WHEN contains(address, '충남') OR contains(address, '천안') OR contains(address, '태안') THEN '충남' WHEN contains(address, '전북') OR contains(address, '전주') OR contains(address, '남원') THEN '전북' WHEN contains(address, '전남') OR contains(address, '여수') OR contains(address, '순천') THEN '전남' WHEN contains(address, '경북') OR contains(address, '포항') OR contains(address, '경주') THEN '경북' WHEN contains(address, '경남') OR contains(address, '창원') OR contains(address, '김해') THEN '경남' WHEN contains(address, '제주') THEN '제주' END AS address_region, CASE WHEN contains(venue, '서울') OR contains(venue, '종로') OR contains(venue, '중구') OR contains(venue, '용산') OR contains(venue, '강남') OR contains(venue, '서초') OR contains(venue, '송파') OR contains(venue, '마포') OR contains(venue, '영등포') OR contains(venue, '이태원') THEN '서울' WHEN contains(venue, '경기') OR contains(venue, '수원') OR contains(venue, '성남') OR contains(venue, '용인') OR contains(venue, '고양') OR contains(venue, '부천') OR contains(venue, '안양') OR contains(venue, '화성') OR contains(venue, '일산') THEN '경기' WHEN contains(venue, '인천') THEN '인천' WHEN contains(venue, '부산') THEN '부산' WHEN contains(venue, '대구') THEN '대구' WHEN contains(venue, '대전') THEN '대전' WHEN contains(venue, '광주') THEN '광주' WHEN contains(venue, '울산') THEN '울산' WHEN contains(venue, '세종') THEN '세종' WHEN contains(venue, '강원') OR contains(venue, '춘천') OR contains(venue, '강릉') THEN '강원' WHEN contains(venue, '충북') OR contains(venue, '청주') THEN '충북' WHEN contains(venue, '충남') OR contains(venue, '천안') OR contains(venue, '태안') THEN '충남' WHEN contains(venue, '전북') OR contains(venue, '전주') OR contains(venue, '남원') THEN '전북' WHEN contains(venue, '전남') OR contains(venue, '여수') OR contains(venue, '순천') THEN '전남' WHEN contains(venue, '경북') OR contains(venue, '포항') OR contains(venue, '경주') THEN '경북' WHEN contains(venue, '경남') OR contains(venue, '창원') OR contains(venue, '김해') THEN '경남' WHEN contains(venue, '제주') THEN '제주' END AS venue_region
FROM exhibition_state
